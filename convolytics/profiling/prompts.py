"""Prompt templates and their token budgets."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from convolytics.errors import InputError
from convolytics.functions.text import CHARS_PER_TOKEN
from convolytics.schemas import PROFILE_FIELDS
from convolytics.sources.tables import collect_bounded

# Placeholder for a profile field that the conversation does not mention.
NOT_MENTIONED = "Not mentioned"
# Chunking assumes fewer characters per token than token estimation does, as a safety margin.
CHUNKING_CHARS_PER_TOKEN = 3

_MAX_TEMPLATES = 1_000


def max_chars_for_tokens(tokens: int) -> int:
    """Return the maximum text length whose estimated token count does not exceed ``tokens``."""
    chars = math.ceil((tokens + 1) * CHARS_PER_TOKEN)
    while math.floor(chars / CHARS_PER_TOKEN) > tokens:
        chars -= 1
    return chars


@dataclass(frozen=True)
class Prompt:
    """A prompt template for a transcript chunk, with per-request token limits.

    ``reserved_tokens`` is the minimum reserved for the template, so that it can be reworded without
    shifting the chunk boundaries that recorded replies refer to.
    """

    system_text: str
    user_prefix: str
    user_suffix: str
    max_tokens: int = 5000
    output_tokens: int = 800
    reserved_tokens: int = 0

    @property
    def budget(self) -> int:
        """The number of tokens available for the transcript."""
        template_tokens = int(
            len(self.system_text + self.user_prefix + self.user_suffix)
            / CHARS_PER_TOKEN
        )
        return (
            self.max_tokens
            - self.output_tokens
            - max(template_tokens, self.reserved_tokens)
        )

    @property
    def longest_chunk(self) -> int:
        """The maximum chunk length, in characters, that fits the token budget."""
        return max_chars_for_tokens(self.budget)

    def messages(self, text: str) -> list[dict[str, str]]:
        """Build the system and user messages for ``text``."""
        contents = {
            "system": self.system_text,
            "user": self.user_prefix + text + self.user_suffix,
        }
        return [
            {"role": role, "content": content} for role, content in contents.items()
        ]

    def input_tokens(self, num_chars: int) -> int:
        """Estimate the input tokens of both messages for a text of ``num_chars`` characters."""
        lengths = (
            len(self.system_text),
            len(self.user_prefix + self.user_suffix) + num_chars,
        )
        return sum(int(length / CHARS_PER_TOKEN) for length in lengths)


DEFAULT_PROMPT = Prompt(
    system_text=(
        "You keep customer notes for a chat service. Answer with one JSON object that has a string "
        f"for each of these keys: {', '.join(PROFILE_FIELDS)}. Note only what the fan says "
        "outright, in short sentences, and leave out health, finances and anything that locates a "
        f'person. Write "{NOT_MENTIONED}" for a key with nothing to note.'
    ),
    user_prefix="Part of a chat:\n\n",
    user_suffix="\n\nNotes as JSON:",
    reserved_tokens=581,
)


def read_prompts(templates: DataFrame) -> dict[str, Prompt]:
    """Collect the prompt templates into a dict keyed by template name."""
    rows = [
        row.asDict()
        for row in collect_bounded(templates, _MAX_TEMPLATES, "prompt templates")
    ]
    return {row.pop("template_name"): Prompt(**row) for row in rows}


def read_prompt(templates: DataFrame, name: str = "default") -> Prompt:
    """Return the named prompt template, raising ``InputError`` if it does not exist."""
    prompts = read_prompts(templates)
    if name not in prompts:
        raise InputError(f"There is no prompt template named {name!r}")
    return prompts[name]
