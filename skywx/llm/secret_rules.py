"""Regex rules for secret detection."""

import re
from dataclasses import dataclass
from hashlib import sha256


@dataclass(frozen=True)
class SecretRule:
    """A regex whose leftmost, non-overlapping matches are secrets if capture ``group`` meets ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A version ID that changes whenever the rule definition changes."""
        definition = f"{self.pattern}\n{self.min_length}\n{self.group}"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Generic heuristics for detecting secrets.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published key and token formats. Each starts with a literal prefix, which keeps the search fast.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,48}-----)?",
    ),
    SecretRule("github_token", r"g(?:h[pousr]_[A-Za-z0-9]{36,}|ithub_pat_\w{40,})"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe_key", r"sk_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,128}+:[^\s/@]{3,128}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES
