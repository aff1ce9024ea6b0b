"""The HTTP authority client, with the network replaced by an in-process stand-in."""

import io
import json
import urllib.error

import pytest

from keymend.operators import remote


class FakeResponse(io.BytesIO):
    def __init__(self, status, body=b""):
        super().__init__(body)
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def install(monkeypatch, answers):
    """Replace urlopen with a queue of made-up answers; returns the requests seen."""
    seen = []

    def fake_urlopen(req, timeout):
        seen.append((req.get_method(), req.full_url, req.data))
        status, body = answers.pop(0)
        if status >= 400:
            raise urllib.error.HTTPError(req.full_url, status, "made-up error", {}, None)
        return FakeResponse(status, body)

    monkeypatch.setattr(remote.urllib.request, "urlopen", fake_urlopen)
    return seen


def test_by_uuid_retries_then_parses(monkeypatch):
    seen = install(monkeypatch, [(429, b""), (502, b""), (200, json.dumps({"id": "u1", "name": "Ann"}).encode()), (204, b"")])
    client = remote.HttpAuthority("https://auth.example", retries=3, backoff=0)
    assert client("uuid", ["u1", "u2"]) == [("u1", "found", "u1", "Ann"), ("u2", "missing", None, None)]
    assert [m for m, _, _ in seen] == ["GET"] * 4
    assert seen[0][1].endswith("/sessionserver/session/minecraft/profile/u1?unsigned=true")


def test_by_name_statuses(monkeypatch):
    answers = [
        (200, b"[]"),
        (200, json.dumps([{"id": "u1", "name": "Ann"}]).encode()),
        (200, json.dumps([{"id": "u1", "name": "Ann"}, {"id": "u2", "name": "ann"}]).encode()),
    ]
    seen = install(monkeypatch, answers)
    client = remote.HttpAuthority("https://auth.example", backoff=0)
    got = client("name", ["Zed", "Ann", "ann"])
    assert got == [("Zed", "missing", None, None), ("Ann", "found", "u1", "Ann"), ("ann", "ambiguous", None, None)]
    assert seen[0][0] == "POST" and json.loads(seen[0][2]) == ["Zed"]


def test_failures_raise_instead_of_missing(monkeypatch):
    install(monkeypatch, [(500, b"")] * 3)
    client = remote.HttpAuthority("https://auth.example", retries=2, backoff=0)
    with pytest.raises(remote.AuthorityError):
        client("uuid", ["u1"])
    install(monkeypatch, [(404, b"")])
    with pytest.raises(remote.AuthorityError):
        client("uuid", ["u1"])
