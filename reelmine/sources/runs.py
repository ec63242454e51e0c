"""Resumable runs that write one numbered directory per step."""

import itertools
import json
import uuid
from typing import Any

from reelmine.sources.files import Location

_METADATA_FILE = "_run.json"


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex


def open_run(output: Location, **settings: Any) -> str:
    """Start or resume the run that writes to ``output``, and return its ID.

    Saved steps can only be reused with the same ``settings``, so a mismatch raises ``ValueError``.
    """
    metadata_file = output / _METADATA_FILE
    if not metadata_file.exists():
        metadata_file.create_text(
            json.dumps({"run": new_run_id(), "settings": settings})
        )
    metadata = json.loads(metadata_file.read_text())
    if metadata["settings"] != settings:
        raise ValueError(
            f"{output} was written with {metadata['settings']} and cannot go on with {settings}"
        )
    return metadata["run"]


def read_run_id(output: Location) -> str:
    """Return the ID of the run that wrote ``output``."""
    return json.loads((output / _METADATA_FILE).read_text())["run"]


def list_completed_steps(output: Location, n_steps: int) -> list[Location]:
    """List step directories ``1`` to ``n_steps``, stopping before the first missing or incomplete one."""
    return list(
        itertools.takewhile(
            Location.is_finished, (output / n for n in range(1, n_steps + 1))
        )
    )
