"""Unicode normalization of keys, as a vectorized (Arrow-batched) helper."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _nfc_series(keys: pd.Series) -> pd.Series:
    return keys.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(column) -> Column:
    """Unicode normalization form NFC of each key (NULL stays NULL)."""
    return pandas_udf(_nfc_series, "string")(column)
