"""Fake HTTP sites that serve canned responses from a dictionary and log requests to a folder."""

from __future__ import annotations

import io
import json
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.request import Request

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeSite:
    """Serve each URL's `(status, body)` responses from `answers` in order, then repeat the last one."""

    answers: dict[str, list[tuple[int, bytes]]]
    folder: Path

    def __call__(self, request: Request) -> io.BytesIO:
        attempt = len(self.requests(request.full_url))
        entry = {
            "url": request.full_url,
            "headers": dict(request.header_items()),
            "redirected": request.headers,
        }
        temp_path = self.folder / uuid.uuid4().hex
        temp_path.write_text(json.dumps(entry))
        temp_path.rename(temp_path.with_suffix(".request"))
        if request.full_url not in self.answers:
            raise URLError("no route")
        status, body = self.answers[request.full_url][: attempt + 1][-1]
        if status != 200:
            raise HTTPError(request.full_url, status, "refused", None, None)
        return io.BytesIO(body)

    def requests(self, url: str | None = None) -> list[dict]:
        entries = [
            json.loads(path.read_text()) for path in self.folder.glob("*.request")
        ]
        return [entry for entry in entries if url in (None, entry["url"])]


class _Response(io.BytesIO):
    def __init__(self, body: bytes, headers: dict[str, str]):
        super().__init__(body)
        self.headers = headers


@dataclass(frozen=True)
class FakeFileSite(FakeSite):
    """Also serve range requests for the ETag `version`. Responses starting at an offset in `cuts` are truncated halfway."""

    version: str = '"1"'
    cuts: tuple[int, ...] = ()

    def __call__(self, request: Request) -> io.BytesIO:
        body = super().__call__(request).read()
        if request.get_header("If-range") != self.version:
            headers = {
                "Accept-Ranges": "bytes",
                "ETag": self.version,
                "Content-Length": str(len(body)),
            }
            return _Response(
                body[: len(body) // 2] if 0 in self.cuts else body, headers
            )
        first, last = map(
            int, request.get_header("Range").removeprefix("bytes=").split("-")
        )
        stop = (first + last) // 2 if first in self.cuts else last + 1
        return _Response(
            body[first:stop], {"Content-Range": f"bytes {first}-{last}/{len(body)}"}
        )

    def ranges(self) -> list[str]:
        return sorted(
            entry["headers"]["Range"]
            for entry in self.requests()
            if "Range" in entry["headers"]
        )
