import numpy as np
import pandas as pd
import pytest


def test_forest_of_the_survey(spark, sf001):
    from strata.plans.survey import survey_random_forest
    got = survey_random_forest(spark, sf001).toPandas()
    test = got[got["split"] == "test"]
    assert 1 - ((test["prediction"] - test["y"]) ** 2).sum() / ((test["y"] - test["y"].mean()) ** 2).sum() > 0.3
