"""Bin packing within one task: best-fit decreasing, improved by local search over underfull bins.

A bin is a list of lengths. Each exchange shifts load from an emptier bin to a fuller one. This increases the
sum of squared loads, which guarantees termination, and drains the emptiest bins until they can be dropped.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(best_fit)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move or swap up to two items at a time until no fuller bin gains load. Return non-empty bins, fullest first."""
    bins = [list(items) for items in bins]
    while _sweep([items for items in bins if 0 < sum(items) < capacity], capacity):
        pass
    return sorted(filter(None, bins), key=sum, reverse=True)


def _sweep(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins not yet visited. Return True if any bin changed."""
    underfull_bins.sort(key=sum, reverse=True)
    candidates = _Offers(underfull_bins)
    changed = False
    heap = [(-sum(items), bin_id) for bin_id, items in enumerate(underfull_bins)]
    while heap:
        negated_load, bin_id = heapq.heappop(heap)
        receiver = underfull_bins[bin_id]
        if sum(receiver) != -negated_load:
            heapq.heappush(heap, (-sum(receiver), bin_id))
            continue
        candidates.withdraw(bin_id)
        while receiver and (
            exchange := _find_best_exchange(
                receiver, capacity - sum(receiver), candidates
            )
        ):
            outgoing, donor_id, incoming = exchange
            candidates.withdraw(donor_id)
            _move_bundle(outgoing, receiver, underfull_bins[donor_id])
            _move_bundle(incoming, underfull_bins[donor_id], receiver)
            candidates.post(donor_id)
            changed = True
    return changed


def _find_best_exchange(
    receiver: Bin, free_space: int, candidates: "_Offers"
) -> tuple[Bundle, int, Bundle] | None:
    """Return the (outgoing bundle, donor bin ID, incoming bundle) that fills the most free space, or None.

    Ties go to the exchange with the most outgoing items, because small items are best for filling later bins.
    """
    bundles = {0: ()} | _bundles_by_total(receiver)
    gain, _, total = max(
        (candidates.largest(total + free_space) - total, len(outgoing), total)
        for total, outgoing in bundles.items()
    )
    return (bundles[total], *candidates.latest(total + gain)) if gain > 0 else None


def _bundles_by_total(items: Bin) -> dict[int, Bundle]:
    """Map each sum of one or two items to a bundle with that sum, preferring single items."""
    counts = Counter(items)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return pairs | {length: (length,) for length in counts}


def _move_bundle(bundle: Bundle, source: Bin, target: Bin) -> None:
    for length in bundle:
        source.remove(length)
        target.append(length)


class _Offers:
    """Index of the candidate bundles that bins can exchange, keyed by total length."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._totals = [0]
        self._by_total = defaultdict(dict)
        for bin_id in range(len(bins)):
            self.post(bin_id)

    def post(self, bin_id: int) -> None:
        for total, bundle in _bundles_by_total(self._bins[bin_id]).items():
            if not self._by_total[total]:
                insort(self._totals, total)
            self._by_total[total][bin_id] = bundle

    def withdraw(self, bin_id: int) -> None:
        for total in _bundles_by_total(self._bins[bin_id]):
            del self._by_total[total][bin_id]
            if not self._by_total[total]:
                del self._totals[bisect_left(self._totals, total)]

    def largest(self, limit: int) -> int:
        """Return the largest indexed total that does not exceed ``limit``, or 0."""
        return self._totals[bisect_left(self._totals, limit + 1) - 1]

    def latest(self, total: int) -> tuple[int, Bundle]:
        """Return the last (bin ID, bundle) indexed for ``total``. That bin is the emptiest or one being drained."""
        return next(reversed(self._by_total[total].items()))
