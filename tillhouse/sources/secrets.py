"""Resolve and redact secrets to keep them out of configuration files and the audit log."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

_PLACEHOLDER = re.compile(r"\$\{(env|file):([^}]+)\}")

# All secrets resolved by this process, tracked for redaction because a later error from any job may contain one.
_resolved_secrets: set[str] = set()


def resolve_secrets(text: str) -> str:
    """Replace each ``${env:NAME}`` and ``${file:PATH}`` placeholder with its secret value."""
    return _PLACEHOLDER.sub(_resolve_placeholder, text)


def resolve_secret_options(options: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: resolve_secrets(value) if isinstance(value, str) else value
        for key, value in options.items()
    }


def escape_string(text: str) -> str:
    """Escape backslashes and double quotes for use in a double-quoted string."""
    return text.replace("\\", "\\\\").replace('"', '\\"')


def redact(text: str) -> str:
    """Redact every resolved secret, plain or escaped. Connectors often include their options in error messages."""
    for secret in sorted(_resolved_secrets - {""}, key=len, reverse=True):
        text = text.replace(secret, "[redacted]")
    return text


def _resolve_placeholder(placeholder: re.Match[str]) -> str:
    provider, name = placeholder.groups()
    if provider == "env" and name not in os.environ:
        raise LookupError(f"The secret {name} is not set in the environment.")
    secret = (
        os.environ[name]
        if provider == "env"
        else Path(name).read_text("utf-8").rstrip("\n")
    )
    _resolved_secrets.update([secret, escape_string(secret)])
    return secret
