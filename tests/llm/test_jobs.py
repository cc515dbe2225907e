import subprocess
import sys
from pathlib import Path

import pytest

from shelfrank.llm import jobs
from tests.llm.corpora import corpus


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.exact_duplicates,
        jobs.language_report,
        jobs.near_duplicates,
        jobs.packed_pieces,
    ],
)
def test_empty_input_returns_no_rows(spark, stored, job):
    assert job(spark, stored(documents=corpus(spark, []))).collect() == []


def test_jobs_import_without_tokenizer_libraries():
    script = "import sys; sys.modules.update(tokenizers=None, sentencepiece=None); import shelfrank.llm.jobs"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(jobs.__file__).parents[2], check=True
    )
