"""Run one corpus operator over a folder of tables, and write its result to a new folder."""

from __future__ import annotations

import argparse

from clickwalk.llm.exact_duplicates import write_without_copies
from clickwalk.llm.licenses import write_license_statements
from clickwalk.llm.line_duplicates import write_without_repeated_lines
from clickwalk.llm.manifest import write_manifest, write_manifest_audit
from clickwalk.llm.mixing import write_mixed_corpus
from clickwalk.llm.near_duplicates import write_without_near_copies
from clickwalk.llm.neighbours import write_neighbour_graph
from clickwalk.llm.packing import write_training_sequences
from clickwalk.llm.periodic_runs import write_collapsed_runs
from clickwalk.llm.personal_data import write_redacted
from clickwalk.llm.repeated_passages import write_without_repeated_passages
from clickwalk.llm.toxicity import write_without_toxic
from clickwalk.llm.url_filter import write_url_verdicts
from clickwalk.session import build_session

JOBS = {
    "filter-urls": write_url_verdicts,
    "scan-licenses": write_license_statements,
    "drop-toxic": write_without_toxic,
    "drop-copies": write_without_copies,
    "drop-near-copies": write_without_near_copies,
    "drop-repeated-lines": write_without_repeated_lines,
    "drop-repeated-passages": write_without_repeated_passages,
    "collapse-runs": write_collapsed_runs,
    "redact": write_redacted,
    "link-neighbours": write_neighbour_graph,
    "mix": write_mixed_corpus,
    "pack": write_training_sequences,
    "manifest": write_manifest,
    "audit": write_manifest_audit,
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        prog="python -m clickwalk.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of Parquet tables")
    parser.add_argument("output_dir", help="must not exist yet")
    arguments = parser.parse_args()
    JOBS[arguments.job](build_session(), arguments.data_dir, arguments.output_dir)
