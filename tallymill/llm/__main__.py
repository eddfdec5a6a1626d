"""Commands that prepare a training corpus from Parquet or CSV input with ``doc_id`` and ``text`` columns."""

from tallymill import cli
from tallymill.llm.jobs import JOBS

if __name__ == "__main__":
    cli.run_jobs(JOBS, "tallymill.llm", __doc__.replace("`", ""))
