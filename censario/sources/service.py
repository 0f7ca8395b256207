"""Executor-side client for the statistics service: builds request URLs and streams CSV responses.

A URL selects members by variable: ``BASE/DATASET/2:LABEL:LABEL,9915:CODE:CODE``.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import quote
from urllib.request import urlopen

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The service's IDs for the breakdown and municipality variables.
LABEL_VARIABLE = 2
PLACE_VARIABLE = 9915

_BLOCK_BYTES = 1 << 16


def read_address(address: str, timeout_seconds: float = 120) -> Iterator[bytes]:
    """Stream the response from an ``https:`` or ``file:`` URL in chunks."""
    with urlopen(address, timeout=timeout_seconds) as response:
        while chunk := response.read(_BLOCK_BYTES):
            yield chunk
        # Reading in chunks does not raise if the connection closes early, so check for truncation.
        if getattr(response, "length", None):
            raise ConnectionError(
                f"{response.length} bytes of {address} did not arrive"
            )


@dataclass(frozen=True)
class StatisticsService:
    """Client for the statistics service, with request batching and concurrency settings.

    ``transport`` yields the response bytes for a URL in chunks of any size. If it raises, Spark
    retries the task and eventually fails the job. Set ``labels_per_request`` to spread the lines of
    a single large municipality across several tasks.
    """

    base_address: str
    places_per_request: int = 100
    parallel_requests: int = 8
    page_bytes: int = 1 << 16
    transport: Callable[[str], Iterable[bytes]] = read_address
    labels_per_request: int | None = None

    def address(
        self, dataset: int, codes: Sequence[int], labels: Sequence[str | int] = ()
    ) -> str:
        """Build the request URL for the given municipalities, optionally filtered by ``labels``."""
        selections = [
            ":".join(quote(str(part), safe="") for part in (variable, *members))
            for variable, members in ((LABEL_VARIABLE, labels), (PLACE_VARIABLE, codes))
            if members
        ]
        return f"{self.base_address.rstrip('/')}/{dataset}/{','.join(selections)}"

    def addresses(
        self, dataset: int, codes: Iterable[int], labels: Sequence[str | int] = ()
    ) -> Iterator[str]:
        """Yield batched request URLs that cover each municipality and label combination once."""
        batch_size = self.labels_per_request
        label_batches = (
            [*batched(dict.fromkeys(labels), batch_size)]
            if labels and batch_size
            else [labels]
        )
        for code_batch in batched(codes, self.places_per_request):
            for label_batch in label_batches:
                yield self.address(dataset, code_batch, label_batch)

    def pages(self, address: str) -> Iterator[bytes]:
        """Stream a response as pages that each start with the CSV header, to limit memory use."""
        buffer = bytearray()
        for chunk in self.transport(address):
            # Flush complete lines, keeping the header and any partial line for the next page.
            start = buffer.find(b"\n") + 1
            end = buffer.rfind(b"\n") + 1
            if end - start >= self.page_bytes:
                yield bytes(buffer[:end])
                del buffer[start:end]
            buffer += chunk
        yield bytes(buffer)
