"""K-way merge of sorted string runs using a loser tree (Bingmann, Eberle and Sanders, 2017).

The tree tracks longest common prefix (LCP) lengths to avoid comparing a prefix twice.
"""

from collections.abc import Iterator, Sequence

EXHAUSTED = -1
INITIAL_COMPARE_BYTES = 16


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(first), len(second))
    for stop in (min(known + INITIAL_COMPARE_BYTES, end), end):
        if diff_bits := int.from_bytes(first[known:stop]) ^ int.from_bytes(
            second[known:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        known = stop
    return end


def merge(
    runs: Sequence[Sequence[bytes]], lcps: Sequence[Sequence[int]]
) -> Iterator[tuple[int, int, int]]:
    """Yield (run index, position in run, LCP with the previous string) for all strings in sorted order.

    ``lcps`` holds each string's LCP with its predecessor in the same run. Each tree node stores the losing run
    and the LCP of that run's head with the winner. After a string is emitted, all LCPs on its path to the root
    are relative to that string, as is the LCP of its successor. Of two candidates, the one with the longer LCP
    therefore sorts first. Bytes are compared only when the LCPs are equal, starting after the shared prefix.
    """
    n_runs = len(runs)
    heads = [run[0] if run else b"" for run in runs]
    positions = [0] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [EXHAUSTED] * n_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        """Sift a run's head towards the root and return the winner and its LCP.

        If an empty node is reached, store the current winner there and stop.
        """
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if lcp < other_lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif lcp == other_lcp != EXHAUSTED:
                head_lcp = loser_lcps[node] = common_prefix(
                    heads[run], heads[other_run], lcp
                )
                if (
                    heads[other_run][head_lcp : head_lcp + 1]
                    < heads[run][head_lcp : head_lcp + 1]
                ):
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = 0, EXHAUSTED
    for run in range(n_runs):
        winner, lcp = sift_up(run, 0 if runs[run] else EXHAUSTED)
    while lcp != EXHAUSTED:
        yield winner, positions[winner], lcp
        position = positions[winner] = positions[winner] + 1
        if position < len(runs[winner]):
            heads[winner] = runs[winner][position]
            winner, lcp = sift_up(winner, lcps[winner][position])
        else:
            winner, lcp = sift_up(winner, EXHAUSTED)
