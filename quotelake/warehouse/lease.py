"""A file-based lease that prevents processes from modifying the same warehouse concurrently."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from quotelake.sources.files import Location, UniqueFile

log = logging.getLogger(__name__)

LEASE_SECONDS = 300


class LeaseHeldError(RuntimeError):
    """Raised when another process holds the lease."""


@contextmanager
def exclusive(folder: Location, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire and hold the lease on `folder`, or raise `LeaseHeldError`.

    Each process writes its lease file before checking for others, so two can never both acquire it.
    The holder renews its lease in the background; if the process dies, the lease expires.
    """
    lease_file = UniqueFile(folder)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 5):
            try:
                lease_file.touch()
            except Exception:
                log.exception(
                    "could not renew the lease on %s; will try again", folder.path
                )

    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        renewal_times = folder.modification_times()
        now = renewal_times.pop(lease_file.name)
        if any(
            now - renewed_at < lease_seconds for renewed_at in renewal_times.values()
        ):
            raise LeaseHeldError(f"another process holds {folder.path}")
        yield
    finally:
        released.set()
        renewal_thread.join()
        lease_file.remove()
