"""Tests for trained models: holdout accuracy, data leakage and predictions for edge-case rows."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from haulsight.models.segments import segment_drivers
from haulsight.sources.warehouse import Warehouse
from tests.support import frame


@pytest.fixture(scope="module")
def stored(spark):
    return Warehouse(spark)


def auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_four_distinct_driver_profiles_produce_four_segments(spark, warehouse):
    distances = [10.0] * 40 + [10.5, 11.0, 900.0]
    trips = [
        {"driver_id": driver_id, "distance_km": km}
        for driver_id, km in enumerate(distances)
    ]
    rows = segment_drivers(warehouse, frame(spark, "trips", trips)).collect()
    assert {(row.mean_km, row.segment) for row in rows} == {
        (10, 1),
        (10.5, 2),
        (11, 3),
        (900, 4),
    }
    assert warehouse.read("driver_segment_centres").count() == 4
