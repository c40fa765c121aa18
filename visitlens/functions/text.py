"""Name normalization for matching spelling variants of the same brand."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trim spaces and straighten curly apostrophes.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names rather than to every row of a visit table.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        lowercased = names.astype("string").str.normalize("NFC").str.lower()
        return lowercased.str.strip(" ").str.replace(
            "\N{RIGHT SINGLE QUOTATION MARK}", "'"
        )

    return normalize(name)
