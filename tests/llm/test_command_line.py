import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from reqgauge.llm.__main__ import REPORTS, main
from tests.llm.support import collect_sorted_by_id, generate_text, make_docs_table


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert len(REPORTS) == 10 and REPORTS.keys() <= set(capsys.readouterr().out.split())


def test_writes_report_and_fails_if_output_exists(spark, tmp_path):
    pq.write_table(
        make_docs_table([generate_text(1, 50), "too short"]),
        tmp_path / "documents.parquet",
    )
    argv = ["quality_verdicts", str(tmp_path), str(tmp_path / "verdicts")]

    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)

    assert collect_sorted_by_id(spark.read.parquet(argv[-1]), "kept") == [
        (True,),
        (False,),
    ]
