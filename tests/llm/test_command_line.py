import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, write_corpus
from tillhouse.llm.__main__ import JOBS, main


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=documents(spark, [(1, "two words"), (2, None)])
    )
    argv = ["quality_rule_verdicts", corpus_dir, str(tmp_path / "verdicts")]
    main(argv)
    assert dict(spark.read.parquet(argv[-1]).select("doc_id", "n_words").collect()) == {
        1: 2,
        2: 0,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
