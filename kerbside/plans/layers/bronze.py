"""Bronze layer: all raw messages, retained so that downstream layers can always be rebuilt."""

from pyspark.sql import DataFrame

from kerbside.functions.wire import decode_text
from kerbside.schemas import ENVELOPE_FIELDS


def decode_messages(messages: DataFrame) -> DataFrame:
    """Select each message's envelope fields and decode its value into the ``payload`` string.

    Nothing is parsed and only the unused key is dropped. Supports batch and streaming DataFrames.
    """
    return messages.select(*ENVELOPE_FIELDS, decode_text("msg_value").alias("payload"))
