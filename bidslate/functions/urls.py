"""SQL expressions for extracting the host from page URLs, including ones a strict URL parser would reject."""

from __future__ import annotations


def host_and_port(url: str) -> str:
    """Strip the scheme, user info, path, query and fragment from a URL."""
    return f"substring_index(regexp_extract(trim({url}), '^(?:[A-Za-z]+://|//)?([^/?#]*)', 1), '@', -1)"


def normalize_host(host_port: str) -> str:
    """Lowercase the output of `host_and_port` and strip the port and trailing dot. An empty result becomes null."""
    stripped = f"regexp_replace({host_port}, r'(?:\\.?:[0-9]*|\\.)\\z', '')"
    return f"lower(nullif(IF(contains({host_port}, ':') OR endswith({host_port}, '.'), {stripped}, {host_port}), ''))"


def label_count(hostname: str) -> str:
    """Count the dot-separated labels in a hostname."""
    return (
        f"(octet_length({hostname}) - octet_length(replace({hostname}, '.', '')) + 1)"
    )


def last_labels(hostname: str, count: str | int) -> str:
    return f"substring_index({hostname}, '.', -({count}))"


def has_empty_label(hostname: str) -> str:
    return f"(startswith({hostname}, '.') OR endswith({hostname}, '.') OR contains({hostname}, '..'))"
