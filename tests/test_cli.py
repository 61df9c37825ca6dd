"""The command line lists the jobs and writes one job's result as Parquet."""

import contextlib
import io
import tempfile

from salesmart.__main__ import main
from tests.oracle import data_dir


def test_list_names_the_jobs():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    names = out.getvalue().split()
    assert "top_products" in names and "load_warehouse" in names and "classifier_rejects" in names


def test_run_writes_the_whole_result(spark):
    from salesmart import jobs

    folder = f"{tempfile.mkdtemp(prefix='salesmart-cli-')}/top"
    main(["run", "top_products", "--extracts", data_dir("sf0.001"), "--out", folder])
    written = sorted(tuple(r) for r in spark.read.parquet(folder).collect())
    assert written == sorted(tuple(r) for r in jobs.top_products_job(spark, data_dir("sf0.001")).collect())
    assert len(written) == 10
