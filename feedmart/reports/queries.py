"""Entry points for running the business reports on a data folder, unless its marts failed their data tests."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.models.layers import Models, StoredModels, open_models
from feedmart.period import ANALYSIS_PERIOD, Period
from feedmart.reports import questions
