"""The result type returned by jobs."""

import logging
from typing import NamedTuple


class JobOutcome(NamedTuple):
    """Whether a job passed its data checks and completed. The CLI maps this to an exit code."""

    ok: bool
    message: str

    def log(self) -> None:
        logging.getLogger("tickflow").log(
            logging.INFO if self.ok else logging.ERROR, self.message
        )
