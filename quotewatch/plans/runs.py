"""Lease-based locking and error handling shared by all job runs."""

import logging
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from quotewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A run that has not renewed its lease within this timeout is considered dead.
LEASE_SECONDS = 90


class JobError(RuntimeError):
    """A job failed. The original exception is its ``__cause__``."""

    def __init__(self, job: str, cause: object):
        super().__init__(f"Job {job} failed: {cause}")
        self.job = job


class JobAlreadyRunningError(JobError):
    """The job is already running."""


@contextmanager
def job_run(
    warehouse: Warehouse, job: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Run a block with an exclusive lease for ``job`` on this warehouse, wrapping any failure in ``JobError``.

    Each run writes its lease file before checking for others, so two concurrent runs cannot both proceed.
    A killed run's lease expires automatically. Failed renewals are retried; if the lease still expires,
    the run fails because another run may have started in the meantime.
    """
    fs, lease_dir = warehouse.files, f"{warehouse.root}/_leases/{job}"
    lease_path, stop_event = f"{lease_dir}/{uuid.uuid4().hex}", threading.Event()
    expires_at = time.monotonic() + lease_seconds

    def renew_lease() -> None:
        nonlocal expires_at
        while (
            not stop_event.wait(lease_seconds / 6)
            and (now := time.monotonic()) < expires_at
        ):
            try:
                fs.write_text(lease_path, "")
                expires_at = now + lease_seconds
            except Exception:
                log.warning(
                    "Could not renew the lease of %s; trying again", job, exc_info=True
                )

    fs.write_text(lease_path, "")
    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        if any(
            age < lease_seconds
            for path, age in fs.ages(lease_dir).items()
            if path != lease_path
        ):
            raise JobAlreadyRunningError(job, "another run is active")
        yield
        if time.monotonic() >= expires_at:
            raise JobError(job, "its lease lapsed")
    except JobError:
        raise
    except Exception as cause:
        raise JobError(job, cause) from cause
    finally:
        stop_event.set()
        renewal_thread.join()
        fs.remove_file(lease_path)
