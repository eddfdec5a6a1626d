"""Synthetic edge-case rows for each test table."""

from datetime import date

from tests.support import INF, NAN, ORDER_HEADER, numbered, order_line, order_row

_ORDER_LINES = [
    # Twelve days with equal sales, so the tiebreaker alone determines the top ten.
    *(
        order_row(f"1/{day}/2021 0:00", 3, 0.1, -4, productline="Kites", year_id=2021)
        for day in range(1, 12)
    ),
    order_row(
        "1/12/2021 0:00",
        1,
        0.3,
        -4,
        productline="Kites",
        year_id=2021,
        customername="Åsa",
        dealsize="S",
    ),
    order_row(
        "01/02/2021 00:00",
        2,
        50.0,
        -4,
        productline="kites ",
        year_id=2021,
        customername="Asa",
        status="",
    ),
    order_row(
        "3/15/2021 23:59",
        5,
        20.0,
        0,
        customername='"Q"; \\ Co',
        year_id=2021,
        dealsize="XL",
    ),
    order_row(
        "3/15/2021 23:59",
        5,
        20.0,
        0,
        customername='"Q"; \\ Co',
        year_id=2021,
        dealsize="XL",
    ),
    order_row(
        "3/15/2021 23:59",
        5,
        20.0,
        9,
        customername='"Q"; \\ Co',
        year_id=2021,
        dealsize="XL",
    ),
    # Late-data boundary: exactly 31 and 32 days before the latest date seen so far.
    order_row(
        "2/12/2021 0:00",
        1,
        7.0,
        1,
        productline="",
        addressline1="two\r\nlines\rand\nmore",
        sales=0.0,
    ),
    order_row(
        "2/12/2021 0:00",
        1,
        7.0,
        9,
        productline="",
        addressline1="two\r\nlines\rand\nmore",
        sales=-0.0,
    ),
    order_row(
        "2/11/2021 0:00",
        -4,
        7.0,
        1,
        postalcode="00100",
        territory="NA",
        state="",
        sales=NAN,
    ),
    order_row(
        "2/11/2021 0:00",
        -4,
        7.0,
        9,
        postalcode="00100",
        territory="NA",
        state="",
        sales=NAN,
    ),
    order_row(
        "2/11/2021 0:00", -4, 7.0, 9, postalcode="00100", territory="NA", sales=NAN
    ),
    # A chunk whose lines are all excluded from the daily totals.
    order_row(None, 1, 1.0, 5, year_id=2022, customername=""),
    order_row("", 1, 1.0, 5),
    order_row("4/1/2021 0:00", None, 1.0, 5),
    order_row("4/1/2021 0:00", 1, NAN, 5, year_id=2021, customername="Asa"),
    order_row("4/1/2021 0:00", 0, INF, 5),
    order_row("4/1/2021 0:00", 2, -INF, 5),
    # Malformed or invalid dates.
    *(
        order_row(date_str, 2147483647, 200.0, 9, productline="Kites")
        for date_str in (
            "2021-03-07",
            "2/30/2021 0:00",
            "3/1/2021 24:00",
            "3/1/21 0:00",
            " 3/1/2021 0:00",
            "3/1/2021 0:0",
        )
    ),
]

_WEATHER_HEADER = (
    'station_id,date,"low, °C",temperaturemax,rain.mm,snow,wind,wind,fog,,never'
)

_CSV_LINES = [
    *numbered(
        "orders/a.csv",
        ORDER_HEADER.replace("PHONE", "TEL").replace("CITY", "CITY "),
        order_line(
            "1/1/2021 0:00",
            2,
            10.5,
            customername='"Kite; ""Big"" Ltd"',
            postalcode="007",
            territory="NA",
        ),
        order_line(
            "1/1/2021 0:00",
            "+2",
            "1e1",
            addressline1='back\\slash and ""bare"" quotes',
            city='""',
        ),
        order_line('"1/2/2021 0:00"', '"3"', ".5", ordernumber=9223372036854775807),
        "",
        "   ",
        "\t",
        ORDER_HEADER,
        "1;4;2.5;1;10;1/3/2021 0:00",
        order_line("1/3/2021 0:00", 1, "5.") + ";extra",
        order_line("1/4/2021 0:00", 1, 2.0, customername='"never closed'),
        order_line("1/4/2021 0:00", 1, 2.0, dealsize='"open; to the end'),
        order_line("1/5/2021 0:00", 1, 9.0, ordernumber=9223372036854775808),
        *(
            order_line("1/6/2021 0:00", quantity, 1.0)
            for quantity in ("2147483648", "3.0", " 3", "n/a", "٢", "-")
        ),
        *(
            order_line("1/7/2021 0:00", 1, price)
            for price in ("1,5", "NaN", "Infinity", "1e999", "1.5d", "0x10", ".")
        ),
    ),
    *numbered(
        "orders/deep/b.csv",
        ORDER_HEADER.lower() + ";MORE",
        order_line("", 1, 1.0),
        order_line(" ", -1, 1.0),
    ),
    *numbered("orders/only-header.csv", "ORDERNUMBER;QUANTITYORDERED"),
    *numbered("orders-old/c.csv", ORDER_HEADER, order_line("1/1/2021 0:00", 99, 99.0)),
    *numbered(
        "weather/a.csv",
        _WEATHER_HEADER,
        "1,2019-12-31,-3,4.5,0,1,0.12,2020-01-01,TRUE,x",
        "2,2019-01-01,cold,7,1.5,3000000000,0.13,2020-02-29,false,,,surplus",
        '3,2020-06-01,1,2,,99999999999999999999,1.005,,False,"a, b"',
        "3,2020-06-02,1,2,,,1.025",
        "",
        "4,2021-02-30,-40,50,,,-0.135",
        "5,2021-1-1,0,1,,,calm",
        "6,2022-01-01",
    ),
    *numbered(
        "weather/b.csv",
        "other,names",
        "7,2023-05-05,1e1,2E1,,,1.35e-1",
        "8,2023-05-06,,,,,0.135",
    ),
    *numbered(
        "points/a.csv",
        "a,b,LABEL",
        "0.5,2,Minor",
        '-7.2E-01,+3,"Fatal, ""unsure"""',
        "?,1.5 m,Fatal ",
        "0.25",
        ",,",
        " ",
        "0.1,900,Minor,checked",
    ),
    *numbered("points/b.csv", "0.3,4,Minor"),
]

_TEXT_LINES = [
    *numbered("articles/Z.txt", "", "   ", " lead  inner trail  "),
    *numbered(
        "articles/a",
        "DisCo Disco DISCO disco state State 1abcd abcd1 a-1-b",
        "tab\there no\u00a0break wide\u3000space ²½Ⅷ ٢７9",
        "𝑥aro𝑦 🎵 e\u0301tat ÉTATS \ufffd a\u2028b\u2029c abcd\u0085",
    ),
    *numbered("articles/deep/b.md", *["page header"] * 6),
    *numbered("lyrics/song.txt", "la la  La", "", "  ", " la"),
    *numbered("lyrics/.txt", "hidden"),
    *numbered("lyrics/song.TXT", "loud"),
    *numbered("lyrics/song.txt.bak", "old"),
    *numbered("lyrics/songxtxt", "near"),
    *numbered("lyrics/deep/song.txt", "deep"),
    *numbered("lyrics/blank.txt", " "),
    *numbered("loose", "word word"),
]

_WEATHER_DAYS = [
    (1, date(2018, 12, 31), -5.0, 3.0, 0.0, 0.12, 0),
    (2, date(2018, 12, 31), -5.0, 3.0, 1.0, 0.13, 0),
    (2, date(2018, 1, 1), -5.0, 1.0, 4.0, NAN, 7),
    (1, date(2019, 1, 1), 9.0, 2.0, 2.5, 1.005, 3),
    (1, date(2019, 1, 1), 9.0, 2.0, 2.5, 1.025, 7),
    (3, date(2020, 2, 29), NAN, INF, None, None, 7),
    (3, date(2021, 5, 5), -INF, 0.1, 0.0, INF, 7),
    (3, date(2021, 5, 5), None, 0.3, 0.0, None, 7),
    (4, None, -60.0, 60.0, 9.0, 30.0, 3),
]

_POINTS_2D = [
    (1, 0.0, 0.0, "Minor"),
    (2, 0.0, 0.0, "Minor"),
    (3, 0.1, 1.0, "Fatal"),
    (4, 1.0, 9.0, "Fatal"),
    (5, 0.9, 10.0, "fatal"),
    (6, -1.0, 5.0, ""),
    (7, -0.9, 5.0, "Fatal "),
    (8, -1.0, 20.0, None),
    (9, NAN, 1000.0, "Minor"),
    (10, 50.0, None, "Unknown"),
    (11, INF, -INF, "Unknown"),
    (12, 0.5, 5.0, "Fatal"),
]

_COMPARISON_TUPLES = [
    (1, "candidate", 1.0, 0.0, None),
    (1, "candidate", -0.0005, 2.0, None),
    (1, "first", -0.0005, 2.1, None),
    (1, "first", 1.05, 0.09, None),
    (1, "second", 1.0, 0.1, None),
    (2, "candidate", 1.0, 1.0, None),
    (2, "candidate", 1.0, 1.0, 5.0),
    (2, "first", 1.0, 1.0, 5.0),
    (2, "first", 1.0, 1.0, 5.0),
    (2, "second", 1.0, 1.0, 5.2),
    (2, "second", 1.0, 1.0, None),
    (3, "candidate", NAN, 1.0, 1.0),
    (3, "candidate", 1e300, INF, 1.0),
    (3, "first", NAN, 1.0, 1.0),
    (3, "first", 1e300, INF, 1.0),
    (4, "first", 2.0005, 1.0, None),
    (5, "Candidate", 1.0, 1.0, None),
    (6, "candidate", 10.0, 10.0, None),
    (6, "first", 11.0, 10.0, None),
    (6, "second", 9.05, 10.0, None),
]

ROWS_BY_TABLE = {
    "order_lines": _ORDER_LINES,
    "csv_lines": _CSV_LINES,
    "text_lines": _TEXT_LINES,
    "documents": list(
        enumerate(
            [
                None,
                "",
                "\n",
                "a",
                "a\r\n\r\nb\rc\n",
                " a \n\n",
                "a\u2028b\x0bc\n\r",
                "a",
            ]
        )
    ),
    "weather_days": _WEATHER_DAYS,
    "revenue_main": [
        (2, 2019, 5),
        (2, 2019, 4),
        (3, 2018, 2**31 - 1),
        (1, 2020, 2**31 - 1),
        (3, 2018, 2**31 - 1),
    ],
    "revenue_extra": [
        (1, None, 2020, 2**31 - 1),
        (2, "web", 2019, -9),
        (9, "web", 2023, -1),
        (9, None, 2015, -1),
    ],
    "xy_samples": [
        *((key, float(key % 7), 2.0 * (key % 7) + key % 3) for key in range(-12, 13)),
        (20, NAN, 1.0),
        (21, 1.0, INF),
        (22, None, None),
    ],
    "x_inputs": [(-1, 0.0), (2, NAN), (3, None), (4, -INF), (5, 1e300), (2**62, 0.1)],
    "points_2d": _POINTS_2D,
    "points_3d": [
        *((key, float(key % 3), 7.0, -100.0 * (key % 3)) for key in range(14)),
        (20, NAN, 99.0, None),
        (21, 99.0, INF, 0.0),
    ],
    "number_ranges": [
        (1, -3, 40),
        (2, 28, 28),
        (3, 28, 28),
        (4, 9, 5),
        (5, None, 7),
        (6, 2147483640, 2147483647),
        (7, -2147483648, -2147483647),
        (8, 46337**2, 46337**2),
        (9, 2**30 - 1, 2**30),
        (10, 3**19, 3**19),
        (11, 3, 3),
        (12, 243, 243),
    ],
    "comparison_tuples": _COMPARISON_TUPLES,
}
