"""JSON text fields: analysis-task parameters and product status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parameter keys of a task's JSON, each holding an array of one string, and our column names.
TASK_PARAM_KEYS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
    "targetPageFlow": "target_page_flow",
}

_PARAM_SCHEMA = ", ".join(f"`{k}` array<string>" for k in TASK_PARAM_KEYS)


def is_json_object(col: Column) -> Column:
    """True when the whole text is a well-formed JSON object.

    JSON functions stop reading where an object ends, whatever follows. So the text also has to be one element of a list.
    """
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(col).isNotNull() & alone, F.lit(False))


def extract_task_params(df: DataFrame, col: str = "task_param") -> DataFrame:
    """Flatten task parameters into named text columns plus ``params_valid``.

    A parameter is the first element of the JSON array under its key; null when the key is
    absent, the value is not an array, the array is empty or the element is null. Comma-joined
    values stay joined. When the text is null or not a JSON object every parameter is null.
    """
    valid = is_json_object(F.col(col))
    parsed = F.from_json(F.col(col), _PARAM_SCHEMA)
    cols = {"params_valid": valid}
    for key, name in TASK_PARAM_KEYS.items():
        cols[name] = F.when(valid, F.get(parsed.getField(key), 0))
    return df.withColumns(cols)


def product_status(col: Column) -> Column:
    """``product_status`` of a JSON extension text as int 0 or 1; null for anything else."""
    raw = F.get_json_object(col, "$.product_status")
    return F.when(raw.isin("0", "1") & is_json_object(col), raw.cast("int"))


def split_ids(col: Column) -> Column:
    """Comma-joined id list to ``array<bigint>`` without empty pieces or unreadable ids."""
    pieces = F.split(col, ",")
    return F.filter(F.transform(pieces, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())


def whole_numbers(col: Column) -> Column:
    """The different numbers of a comma-joined list, as ``array<bigint>``; pieces with other signs than digits are ignored."""
    digits = F.filter(F.split(col, ","), lambda p: p.rlike("^[0-9]+$"))
    return F.array_distinct(F.filter(F.transform(digits, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull()))
