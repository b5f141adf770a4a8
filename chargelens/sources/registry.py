"""Read the manually maintained YAML registry of hospitals."""

from pyspark.sql import DataFrame, SparkSession

from chargelens.schemas import INPUT_TABLE_SCHEMAS

# Maps each column of the ``hospitals`` table to its key in a registry entry.
_ENTRY_KEYS = {
    "hospital_id": "id",
    "hospital_name": "name",
    "health_system": "system",
    "web_domain": "domain",
    "city": "city",
    "state_code": "state",
    "mrf_url": "mrf_url",
}

_YAML_NULLS = ("", "~", "null", "Null", "NULL")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``hospitals`` table from a YAML file with a list of entries under the ``hospitals`` key."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a YAML registry needs PyYAML.") from error

    # BaseLoader keeps every value as a string, so the ID 010 is not parsed as 8, nor the state NO as false.
    entries = yaml.load(
        spark.read.text(path, wholetext=True).first().value, yaml.BaseLoader
    )["hospitals"]
    rows = [
        {
            column: entry[key]
            for column, key in _ENTRY_KEYS.items()
            if entry.get(key, "") not in _YAML_NULLS
        }
        for entry in entries
    ]
    if len({row.get("hospital_id") for row in rows} - {None}) != len(rows):
        raise ValueError(f"Every entry of {path} needs an id of its own.")
    return spark.createDataFrame(rows, INPUT_TABLE_SCHEMAS["hospitals"])
