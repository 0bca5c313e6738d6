"""Single entry point for HTTP requests made by tasks. Callers, such as tests, can inject a different opener."""

from __future__ import annotations

from collections.abc import Callable
from http.client import HTTPException
from typing import BinaryIO
from urllib.request import Request, urlopen

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow import __version__
from ledgerflow.functions.parsing import text_or_empty

Opener = Callable[[Request], BinaryIO]

USER_AGENT = f"ledgerflow/{__version__}"
TIMEOUT_SECONDS = 120
NETWORK_ERRORS = (OSError, HTTPException, ValueError)


def open_url(request: Request) -> BinaryIO:
    """Open an HTTP(S) URL. Other schemes, such as `file:`, are rejected because links come from remote data."""
    if request.type not in ("http", "https"):
        raise ValueError(f"not an HTTP URL: {request.full_url}")
    return urlopen(request, timeout=TIMEOUT_SECONDS)


def url_quoted(text: Column | str) -> Column:
    """Percent-encode text as a URL path segment or query value. Null becomes an empty string."""
    # `url_encode` uses form encoding, which differs from URL percent-encoding for three characters.
    text = F.url_encode(text_or_empty(text))
    for form_encoded, url_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        text = F.replace(text, F.lit(form_encoded), F.lit(url_encoded))
    return text
