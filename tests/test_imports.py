"""CSV exports with malformed rows, and deliveries that repeat keys; all rows are made up for the test."""

import pytest
from tillsight.sources.tables import read_table

CSV = '''category_id,category_name
1,"Soups, hot"
2,Soups, hot
3
4,"Quoted ""Mains""
and more"
5,"Two
lines",surplus
6,"",
7, NA
8,NA
9,"a"",b"
10,n/a,
'''


def test_other_jobs_stop_at_such_a_row(spark, tmp_path):
    (tmp_path / "menu_categories.csv").write_text(CSV)
    with pytest.raises(Exception, match="more fields than its header"):
        read_table(spark, str(tmp_path), "menu_categories").collect()
    with pytest.raises(Exception, match="more fields than its header"):
        read_table(spark, str(tmp_path), "menu_categories").select("category_id").collect()


def _delivery(spark, *rows):
    return spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "id long, name string, place int")
