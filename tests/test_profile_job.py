"""The exploratory job reports what each report says alone."""

import json
from collections import defaultdict

import pytest

from rateflow.plans import ingest, profile

ALONE = {
    "numeric_summary": profile.numeric_summary,
    "text_summary": profile.text_summary,
    "missing_profile": profile.missing_profile,
    "date_range": profile.date_range,
    "monthly_review_counts": profile.monthly_review_counts,
    "rating_counts": profile.rating_counts,
    "correlation_matrix": profile.correlation_matrix,
}


def as_read(lines) -> list:
    """JSON rows in a fixed order, with fractions rounded: sums of doubles depend on the order of rows."""
    rounded = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((sorted((k, rounded(v)) for k, v in json.loads(line).items()) for line in lines), key=str)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_profile_job_agrees_with_single_reports(spark, data_root, tables):
    folder = str(data_root / tables)
    found = defaultdict(list)
    for line in profile.profile_reviews(spark, folder).collect():
        found[line.report].append(line.row)
    assert json.loads(found.pop("row_count")[0])["rows"] == ingest.row_counts(spark, folder).first().listed_rows
    assert set(found) == set(ALONE)
    for name, report in ALONE.items():
        assert as_read(found[name]) == as_read(r.row for r in report(spark, folder).selectExpr("to_json(struct(*)) AS row").collect())
