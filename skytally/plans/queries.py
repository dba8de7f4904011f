"""End-to-end pipeline runs over the tables in a data directory. Outputs are written to a temporary directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.control_totals import compute_control_totals
from skytally.reports.curated import REPORTS
from skytally.sinks.folder import create_temp_store
from skytally.sources.tables import table_path
