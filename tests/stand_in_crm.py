"""A fake CRM that returns synthetic responses, so tests never use the network."""

import json
import os
from pathlib import Path

from permitloom.operators.delivery import Crm


def make_fake_crm(
    fail_on: str = "nobody",
    failure=(None, None),
    journal: Path | None = None,
    **overrides,
) -> Crm:
    """Build a CRM config with a fake transport that logs accepted posts to ``journal``.

    Requests succeed unless their path or payload contains ``fail_on``. For those, ``failure``
    is the response to return, an exception to raise, or "crash", which accepts the request
    and then kills the process.
    """

    def transport(path, payload, call_key):
        should_fail = fail_on in f"{path} {payload}"
        if should_fail and isinstance(failure, Exception):
            raise failure
        if should_fail and failure != "crash":
            return failure
        if payload is None:
            return 200, json.dumps(
                {"data": [{"Owner": {"name": "Ann"}, "First_Name": path}]}
            )
        entries = json.loads(payload)["data"]
        if journal:
            names = (
                entry.get("First_Name") or entry.get("Lead_Name") for entry in entries
            )
            with journal.open("a") as journal_file:
                journal_file.write("".join(f"{path} {name}\n" for name in names))
        if should_fail:
            os._exit(1)
        ids = [f"{entry.get('First_Name')} /" for entry in entries]
        items = [{"status": "success", "details": {"id": crm_id}} for crm_id in ids]
        return 201, json.dumps({"data": items})

    return Crm(
        transport,
        **{"connections": 2, "pause_seconds": 0, "backoff_seconds": 0} | overrides,
    )


def accepted(journal: Path, module: str) -> list[str]:
    """Return the sorted names of all records the fake CRM accepted for the given module."""
    entries = (line.split(" ", 1) for line in journal.read_text().splitlines())
    return sorted(name for path, name in entries if path == module)
