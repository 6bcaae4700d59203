"""Find the archived messages that an erasure request covers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import quoted
from rowtide.operators.codec import Decoder
from rowtide.sources.envelope import ENVELOPE_SCHEMA

ERASED_FOR_COL = "erased_for"


@dataclass(frozen=True)
class ErasurePolicy:
    """Rules for identifying erasure requests.

    :param decoder: decodes the string field ``key`` and the fields ``is_request`` uses from any payload.
    :param is_request: a predicate over the message columns and decoded record fields.
    """

    decoder: Decoder
    key: str
    is_request: Column

    def requests(self, messages: DataFrame) -> DataFrame:
        """Return each requested key with the time of its earliest request as ``requested_at``."""
        return (
            self.decoder.decode(messages, ["topic", "msg_time"])
            .filter(self._is_valid_request())
            .groupBy(quoted(self.key))
            .agg(F.min("msg_time").alias("requested_at"))
        )

    def mark(self, messages: DataFrame, requests: DataFrame) -> DataFrame:
        """Add ``ERASED_FOR_COL``: the requested key matching the payload or, failing that, the message key.

        The column is null for retained messages, including the requests themselves. Materialized
        ``requests`` are broadcast if small; otherwise adaptive execution handles skew in the joins.
        """
        key = F.col(quoted(self.key))
        payload_lookup_df, msg_key_lookup_df = (
            requests.select(key.alias(name)) for name in ("_named", "_keyed")
        )
        erased_for = F.when(~self._is_valid_request(), F.coalesce("_named", "_keyed"))
        return (
            self.decoder.decode(messages, ENVELOPE_SCHEMA.names)
            .join(payload_lookup_df, key == F.col("_named"), "left")
            .join(
                msg_key_lookup_df,
                F.col("msg_key") == F.col("_keyed").cast("binary"),
                "left",
            )
            .select(*ENVELOPE_SCHEMA.names, erased_for.alias(ERASED_FOR_COL))
        )

    def _is_valid_request(self) -> Column:
        return self.is_request.eqNullSafe(True) & F.col(quoted(self.key)).isNotNull()
