"""In-process stub receivers for dry runs. They simulate each failure mode without network calls."""

from dataclasses import dataclass

from loanbook.delivery.transport import Response, Request
from loanbook.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class StandInPartner:
    """Accepts, rejects, fails or times out deterministically based on the loan id."""

    end_point: str = "stand-in://partner"

    def send(self, request: Request, timeout: float) -> Response:
        match request.object_key % 7:
            case 0:
                raise TimeoutError(f"no answer within {timeout} seconds")
            case 1:
                raise ConnectionError("connection refused")
            case 2:
                return Response(400, "Bad Request")
            case 3:
                return Response(503, "Service Unavailable")
            case 4:
                return Response(201, "Created")
        return Response(200, "OK")


@dataclass(frozen=True)
class StubAuditService:
    """Rejects records whose loan id is divisible by 9 and accepts all others."""

    end_point: str = "stand-in://audit"

    def send(self, request: Request, timeout: float) -> Response:
        if request.object_key % 9 == 0:
            return Response(422, "Unprocessable Content")
        return Response(201, "Created")
