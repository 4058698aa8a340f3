"""Retry logic and log messages for scheduled runs.

The messages match those in ``run_logs``, so jobs that read that table can also monitor these runs.
"""

import logging
from collections.abc import Callable

MAX_ATTEMPTS = 3

RUN_STARTED = "Run started"
RUN_ENDED = "Run ended"
UPLOAD_DONE = "Upload done"

# Message prefixes, followed by a space and a count, date or failure reason.
ROWS_FOUND = "Rows found:"
WATERMARK_SET = "Watermark set to"
ATTEMPT_FAILED = "Try failed:"
RULE_VIOLATED = "Rule broken:"
UPLOAD_FAILED = "Upload failed:"
MAIL_FAILED = "Mail failed:"

log = logging.getLogger(__name__)


class BusinessRuleError(ValueError):
    """Non-retryable error raised for invalid input that requires manual correction."""


def run_with_retries[Result](operation: Callable[[], Result]) -> Result:
    """Call ``operation``, which must be idempotent, and retry on failure.

    ``BusinessRuleError`` is raised immediately, and other errors after ``MAX_ATTEMPTS`` attempts.
    """
    log.info(RUN_STARTED)
    try:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                return operation()
            except BusinessRuleError as error:
                log.error("%s %s", RULE_VIOLATED, error)
                raise
            except Exception as error:
                log.exception("%s %s", ATTEMPT_FAILED, error)
                if attempt == MAX_ATTEMPTS:
                    raise
    finally:
        log.info(RUN_ENDED)
