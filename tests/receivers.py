"""Test receivers that record requests on disk so they are visible across Spark worker processes."""

import json
import os
import time
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from loanbook.delivery.standins import StandInPartner
from loanbook.delivery.transport import Transport
from loanbook.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RecordingReceiver:
    """Records each request in its own file, then delegates to the wrapped receiver."""

    folder: Path
    receiver: Transport = StandInPartner()
    delay: float = 0.0
    end_point: str = "recorder://"

    def send(self, request, timeout):
        start_time = time.monotonic()
        time.sleep(self.delay)
        record = request._asdict() | {
            "timeout": timeout,
            "began": start_time,
            "ended": time.monotonic(),
        }
        self.folder.mkdir(parents=True, exist_ok=True)
        (self.folder / uuid4().hex).write_text(json.dumps(record))
        return self.receiver.send(request, timeout)

    def received(self):
        return [json.loads(path.read_text()) for path in self.folder.glob("*")]

    def keys(self):
        return sorted(request["idempotency_key"] for request in self.received())


@dataclass(frozen=True)
class CrashOnceReceiver(RecordingReceiver):
    """Kills its worker process right after the fifth request to simulate executor loss."""

    def send(self, request, timeout):
        try:
            return super().send(request, timeout)
        finally:
            if len(self.received()) == 5:
                os._exit(1)
