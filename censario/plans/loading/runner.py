"""Orchestrate a load run: initialise the warehouse, then load each feed sequentially."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from censario.model.feeds import FEEDS, Feed
from censario.model.vocabulary import CALENDAR_YEARS
from censario.plans.loading.facts import LoadReport, load_feed
from censario.plans.loading.screening import KnownKeys
from censario.plans.loading.setup import initialise_warehouse
from censario.sources.warehouse import Warehouse


class LoadFailedError(RuntimeError):
    """Raised when a feed fails to load. Earlier loads stay committed and later ones are skipped."""

    def __init__(
        self, loaded: Sequence[LoadReport], failed: str, skipped: Sequence[str]
    ):
        self.loaded = list(loaded)
        self.failed = failed
        self.skipped = list(skipped)
        loaded_feeds = [report.feed for report in loaded]
        super().__init__(
            f"loading {failed} failed; loaded: {loaded_feeds}; skipped: {self.skipped}"
        )


def run_loads(
    warehouse: Warehouse,
    municipalities: DataFrame,
    read_lines: Callable[[Feed], DataFrame],
    *,
    feeds: Sequence[Feed] = FEEDS,
    years: range = CALENDAR_YEARS,
    strict: bool = False,
    years_per_commit: int | None = None,
) -> list[LoadReport]:
    """Initialise the warehouse if needed and load ``feeds`` in order, read with ``read_lines``.

    Raises ``WarehouseUnreachableError`` before any feed is read, and ``LoadFailedError`` at the
    first feed that cannot be read or loaded. A rerun resumes from the point of failure.
    """
    initialise_warehouse(warehouse, municipalities, years)
    known_keys = KnownKeys.stored_in(warehouse)
    options = {"strict": strict, "years_per_commit": years_per_commit}
    reports = []
    for index, feed in enumerate(feeds):
        try:
            reports.append(
                load_feed(warehouse, feed, read_lines(feed), known_keys, **options)
            )
        except Exception as error:
            skipped = [remaining_feed.name for remaining_feed in feeds[index + 1 :]]
            raise LoadFailedError(reports, feed.name, skipped) from error
    return reports
