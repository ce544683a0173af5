"""A deterministic finite automaton (DFA) over tokens that accepts exactly the correct BPE encodings.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
with a self-loop on every base symbol. Each merge of ``u`` and ``v`` then adds an arc ``uv`` parallel
to every path ``u v``, and a copy of the target state of ``u`` without the arc ``v``.

All arcs with the same label share a target state, so the transition table only stores each state's
missing arcs. Columns are ordered so that a merge removes one contiguous range, and each row is a
sorted list of such ranges. This fits tens of thousands of states in a few megabytes.
"""

from array import array
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START_STATE = 0
# Length, in symbols, of the prefix used to look up the maximum token length.
_HEAD = 3


@dataclass(frozen=True)
class Automaton:
    """The transition table, plus token id lookups for word-internal and word-final token strings."""

    inner_tokens: dict[str, int]
    final_tokens: dict[str, int]
    longest_by_head: dict[str, int]
    targets: array
    columns: array
    gaps: list[array]

    def step(self, state: int, token: int) -> int | None:
        """Return the next state for ``token``, or None if ``state`` has no such arc."""
        is_missing = bisect_right(self.gaps[state], self.columns[token]) & 1
        return None if is_missing else self.targets[token]

    def encode(self, word: str) -> list[int]:
        """Return the token ids on the unique path that matches ``word``.

        Uses longest-match-first search with backtracking. At most one path reaches each position
        in the word, so backtracking never repeats work and the runtime is linear in the word length.
        """
        inner_tokens = self.inner_tokens
        final_tokens = self.final_tokens
        get_max_length = self.longest_by_head.get
        gaps = self.gaps
        columns = self.columns
        targets = self.targets
        word_length, tokens, starts = len(word), [], []
        start = 0
        row = gaps[START_STATE]
        end = get_max_length(word[:_HEAD], _HEAD - 1)
        while start < word_length:
            if end >= word_length:
                end = word_length
                token = final_tokens.get(word[start:])
            else:
                token = inner_tokens.get(word[start:end])
            if token is not None and not bisect_right(row, columns[token]) & 1:
                tokens.append(token)
                starts.append(start)
                start, row = end, gaps[targets[token]]
                end += get_max_length(word[start : start + _HEAD], _HEAD - 1)
                continue
            end -= 1
            while end == start:
                tokens.pop()
                start, end = starts.pop(), end - 1
                row = gaps[targets[tokens[-1]] if tokens else START_STATE]
        return tokens


def compile_merges(
    vocabulary: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    end_of_word_suffix: str = "",
) -> Automaton:
    """Build the automaton from ``merges``, given in priority order.

    ``end_of_word_suffix``, if set, marks the last token of a word. Every merge must create a new
    token from previously defined ones, which holds for any merge list produced by BPE training.
    """
    rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
    merged_tokens = {token for _, _, token in rules}
    base_symbols = [
        token for token in vocabulary.values() if token not in merged_tokens
    ]
    _validate_merge_order(base_symbols, rules)

    # A token's column range also covers later tokens that have it as a prefix, because they
    # inherit both its arcs and its missing arcs.
    widths = [1] * (max(vocabulary.values()) + 1)
    for left, _, token in reversed(rules):
        widths[left] += widths[token]
    columns = [0] * len(widths)
    ends = [0] * len(widths)
    next_column = 0
    for token in base_symbols:
        columns[token], ends[token] = next_column, next_column + widths[token]
        next_column = ends[token]

    start_row = array("i")
    target_rows = dict.fromkeys(base_symbols, start_row)
    for left, right, token in rules:
        gap = array("i", (columns[right], ends[right]))
        columns[token], ends[token] = ends[left] - widths[token], ends[left]
        ends[left] = columns[token]
        if left not in target_rows or right not in target_rows:
            continue
        row = target_rows[left]
        insert_index = bisect_right(row, gap[0])
        if insert_index % 2 == 0:
            target_rows[token] = target_rows[right]
            target_rows[left] = row[:insert_index] + gap + row[insert_index:]

    state_ids = {id(start_row): START_STATE}
    targets = array("i", [START_STATE] * len(widths))
    gaps = [start_row]
    for token, row in target_rows.items():
        if id(row) not in state_ids:
            state_ids[id(row)] = len(gaps)
            gaps.append(row)
        targets[token] = state_ids[id(row)]

    inner = final = {
        label: token for label, token in vocabulary.items() if token in target_rows
    }
    if end_of_word_suffix:
        final = {
            k.removesuffix(end_of_word_suffix): t
            for k, t in inner.items()
            if k.endswith(end_of_word_suffix)
        }
        inner = {k: t for k, t in inner.items() if not k.endswith(end_of_word_suffix)}
    labels = sorted([*inner, *final], key=len)
    max_length_by_prefix = {
        label[:_HEAD]: len(label) for label in labels if len(label) >= _HEAD
    }
    return Automaton(
        inner, final, max_length_by_prefix, targets, array("i", columns), gaps
    )


def _validate_merge_order(
    base_symbols: list[int], rules: list[tuple[int, int, int]]
) -> None:
    known_tokens = set(base_symbols)
    for rank, (left, right, token) in enumerate(rules):
        if (
            token in known_tokens
            or left not in known_tokens
            or right not in known_tokens
        ):
            raise ValueError(
                f"merge {rank} does not make a new token out of earlier ones"
            )
        known_tokens.add(token)
