"""Input table names, column names and business rules shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from plumbline.operators.schema import feature_columns
from plumbline.operators.splits import TEST, TRAIN
from plumbline.operators.training import TrainingSet

ROLL_TABLE = "properties_2017"
LAND_USES_TABLE = "propertylandusetype"
REVISIONS_TABLE = "property_revisions"

PARCEL_ID = "parcelid"
LAND_USE_ID = "propertylandusetypeid"
LAND_USE_NAME = "propertylandusedesc"
POSTAL_AREA = "regionidzip"
AREA = "calculatedfinishedsquarefeet"
ASSESSED_VALUE = "taxvaluedollarcnt"
LOT_SIZE = "lotsizesquarefeet"

# Maps the assessment roll's seven measure columns to their names in the homes extract.
MEASURES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "year_built",
    "taxamount": "taxamount",
    "fips": "fips",
}

# The land uses that count as a single-family home.
HOME_LAND_USES = ("Single Family Residential", "Inferred Single Family Residential")

# The assessment roll year, used to compute ages. Earlier years form the training set.
CURRENT_YEAR = 2017

APPRAISED_VALUE = "appraised_value"


def roll_features(roll: DataFrame) -> list[str]:
    """Return the assessment roll's numeric columns, excluding IDs."""
    return feature_columns(roll, exclude=[PARCEL_ID, LAND_USE_ID, POSTAL_AREA])


def is_assessed_before_current_year() -> Column:
    """Return the predicate for training rows: parcels assessed before `CURRENT_YEAR`."""
    return col("assessmentyear").isNotNull() & (col("assessmentyear") < CURRENT_YEAR)


def split_by_year(year_column: str) -> Column:
    """Return the split label: 'train' before `CURRENT_YEAR`, otherwise 'test'."""
    return when(col(year_column) < CURRENT_YEAR, TRAIN).otherwise(TEST)


def appraisal_features(appraisals: DataFrame) -> list[str]:
    """Return the appraisal feature columns, which hold site inspection measurements."""
    return feature_columns(appraisals, exclude=[PARCEL_ID, APPRAISED_VALUE])


def appraisal_training_set(appraisals: DataFrame) -> TrainingSet:
    """Build a training set from appraisals with no missing target or feature values."""
    return TrainingSet.of(appraisals, appraisal_features(appraisals), APPRAISED_VALUE)
