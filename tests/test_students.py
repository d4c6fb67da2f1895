"""Student jobs: defaults, standardisation, approximate quantiles, layered tables and tuning."""

from __future__ import annotations

import glob
import os

import numpy as np
import pandas as pd
import pytest

from quarry.operators.prepare import truncate_to_int


def test_truncation_known_answers(spark):
    df = spark.createDataFrame([(0.99,), (3.99,), (4.0,), (-0.9,), (None,), (float("nan"),)], "g double")
    assert [r[0] for r in df.select(truncate_to_int("g")).collect()] == [0, 3, 4, 0, None, None]
