"""Row rules for landed events and requested run dates, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.schemas import EVENT_COLUMNS

# Event names a valid event may carry.
VALID_EVENT_NAMES = ("play", "stop")
# A listener id is exactly 22 hexadecimal characters.
USER_ID_PATTERN = r"^[0-9a-fA-F]{22}\z"
# A requested run date is typed as yyyy-MM-dd, nothing else.
RUN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REJECT_MISSING_FIELD = "missing_field"
REJECT_BAD_USER_ID = "bad_user_id"
REJECT_BAD_EVENT_NAME = "bad_event_name"


def event_reject_reason() -> Column:
    """First failing event rule, or NULL for a valid event.

    Order: a NULL field, then a user id that is not 22 hex characters, then a
    name other than exactly 'play' or 'stop' (case and spaces count).
    """
    any_missing = F.lit(False)
    for name in EVENT_COLUMNS:
        any_missing = any_missing | F.col(name).isNull()
    return (F.when(any_missing, F.lit(REJECT_MISSING_FIELD))
            .when(~F.col("user_id").rlike(USER_ID_PATTERN), F.lit(REJECT_BAD_USER_ID))
            .when(~F.col("event_name").isin(*VALID_EVENT_NAMES), F.lit(REJECT_BAD_EVENT_NAME)))


def parse_run_date(text: Column | str) -> Column:
    """The date typed as exactly yyyy-MM-dd, or NULL when malformed or impossible."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(RUN_DATE_PATTERN),
                  F.try_to_date(c, "yyyy-MM-dd"))
