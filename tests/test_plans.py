import contextlib
import io

import pytest

from tripleframe.plans import  schema, statistics


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_the_null_filter(spark, data_dir):
    plan = physical_plan(statistics.count_edges(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(subject), IsNotNull(predicate), IsNotNull(object)]" in plan
    assert "ReadSchema: struct<graph:string,subject:string,predicate:string,object:string>" in plan
