"""Queries over the raw CSV lines in a snapshot's csv_lines table."""

from pyspark.sql import DataFrame, SparkSession

from mealmart.schemas import FOOD, MENU, ORDERS, RESTAURANT, USERS
from mealmart.sources.snapshot import Snapshot
