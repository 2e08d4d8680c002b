"""Path comparison for writes that must not touch what they read."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from urllib.parse import urlparse


def qualify(path: str) -> str:
    """A path with its scheme, normalised, without a trailing slash."""
    p = urlparse(path)
    scheme = p.scheme or "file"
    if len(scheme) == 1:  # a Windows drive letter, not a scheme
        scheme, body = "file", path
    else:
        body = p.path if p.scheme else path
    body = posixpath.normpath(body) if body else "/"
    return f"{scheme}://{p.netloc}{body}".rstrip("/")


def overlaps(a: str, b: str) -> bool:
    """True when the two paths are equal or one lies inside the other."""
    qa, qb = qualify(a), qualify(b)
    return qa == qb or qa.startswith(qb + "/") or qb.startswith(qa + "/")


def check_destination(dest: str, sources: Iterable[str]) -> None:
    """Refuse a destination that equals, contains or lies inside a source."""
    for src in sources:
        if overlaps(dest, src):
            raise ValueError(f"destination {dest!r} overlaps source {src!r}")
