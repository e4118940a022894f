"""Output destinations for extracts. Journal watermarks are tracked separately for each destination."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

from closebook.sinks.text_files import CHANNELS

TABLE = "table"
TEXT = "text"
JSON = "json"
API = "api"

# Supported config output types: text, a JSON payload file, or payloads sent to an API.
TEXT_OUTPUTS = tuple(sorted(set().union(*CHANNELS.values())))
JSON_OUTPUT = "JSON"
API_OUTPUT = "API"
FILE_OUTPUTS = (*CHANNELS["file"], JSON_OUTPUT)


def published_destination() -> Column:
    """Map a config's output type to its destination, or null if it has none."""
    output_type = col("output_type")
    return (
        when(output_type.isin(*TEXT_OUTPUTS), TEXT)
        .when(output_type == JSON_OUTPUT, JSON)
        .when(output_type == API_OUTPUT, API)
    )


def published_channels() -> Column:
    """Map a config's output type to an array of channels: any of ``file``, ``report``, ``json`` and ``api``."""
    output_types_by_channel = {**CHANNELS, JSON: (JSON_OUTPUT,), API: (API_OUTPUT,)}
    requested_channels = (
        when(col("output_type").isin(*output_types), channel)
        for channel, output_types in output_types_by_channel.items()
    )
    return array_compact(array(*requested_channels))
