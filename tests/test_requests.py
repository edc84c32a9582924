import pytest

from tallyforge.plans import requests
from tests.by_hand import requests as by_hand
from tests.support import assert_rows


def test_records(spark, tables):
    assert_rows(
        requests.records(spark, tables.dir),
        by_hand.parse_request_records(tables),
        tolerance=0,
    )


def test_features(spark, tables):
    assert_rows(
        requests.features(spark, tables.dir), by_hand.expected_model_features(tables)
    )


@pytest.mark.usefixtures("cluster_like")
def test_features_when_distributed(spark, awkward):
    assert_rows(
        requests.features(spark, awkward.dir), by_hand.expected_model_features(awkward)
    )
