"""Plans for the button colour experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.jobs import experiments
from tallyhouse.operators.experiments import Experiment, with_parameters
from tallyhouse.plans.parameters import EXPERIMENT_PAGE, SIGNUP_PAGE
from tallyhouse.sources.raw import read_raw

SPLIT_TEST = Experiment("button_color_v3", {"control": 50, "test": 50})
COLOR_TEST = Experiment(
    SPLIT_TEST.name, {"Blue": 20, "Green": 20, "Red": 20, "Orange": 20, "held out": 20}
)
VARIANTS = {
    "Blue": {"button_color": "Blue"},
    "Green": {"button_color": "Green", "paragraph_text": "Start today"},
    "Red": {"button_color": "Red"},
    "Orange": {"button_color": "Orange", "paragraph_text": "Start today"},
}
DEFAULTS = {"button_color": "blue", "paragraph_text": "Welcome"}
TASK_IDS = (1, 2)
EVEN_TASK_COLORS = ("Red", "Orange")


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each user to the control or test variant."""
    return SPLIT_TEST.assign(_users(read_raw(spark, data_dir, "web_events")), "user_id")


def experiment_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the button colour, paragraph and tasks that each exposed user is shown."""
    assignments = COLOR_TEST.assign(_read_exposed_users(spark, data_dir), "user_id")
    treatments = with_parameters(assignments, VARIANTS, DEFAULTS).select(
        "user_id", *DEFAULTS
    )
    return experiments.get_shown_tasks(treatments, TASK_IDS, EVEN_TASK_COLORS)


def experiment_allocation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exposed users for a sample ratio mismatch against the variant weights."""
    assignments = SPLIT_TEST.assign(_read_exposed_users(spark, data_dir), "user_id")
    return SPLIT_TEST.check_allocation(assignments)


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sign-ups within a day of exposure and second-week retention per variant."""
    return experiments.compute_variant_metrics(
        _compute_signup_outcomes(spark, data_dir)
    )


def experiment_signup_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the sign-up rate differs between the test and control variants."""
    return SPLIT_TEST.compare_rates(
        _compute_signup_outcomes(spark, data_dir), "signed_up"
    )


def experiment_retention_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether second-week retention differs between the test and control variants."""
    return SPLIT_TEST.compare_rates(
        _compute_signup_outcomes(spark, data_dir), "retained"
    )


def experiment_revenue_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether revenue per exposed user differs between the test and control variants."""
    outcomes = experiments.compute_revenue_outcomes(read_raw(spark, data_dir, "events"))
    return SPLIT_TEST.compare_means(SPLIT_TEST.assign(outcomes, "user_id"), "revenue")


def _users(hits: DataFrame) -> DataFrame:
    return hits.filter(all_not_null("user_id")).select("user_id").distinct()


def _read_exposed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _users(
        read_raw(spark, data_dir, "web_events").filter(col("url") == EXPERIMENT_PAGE)
    )


def _compute_signup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = read_raw(spark, data_dir, "web_events")
    outcomes = experiments.compute_signup_outcomes(hits, EXPERIMENT_PAGE, SIGNUP_PAGE)
    return SPLIT_TEST.assign(outcomes, "user_id")
