"""Run several iterative solvers in lockstep so they share each pass over the data."""

from collections.abc import Callable, Generator, Iterable, Sequence
from typing import TypeVar

Question = TypeVar("Question")
Answer = TypeVar("Answer")
Fitted = TypeVar("Fitted")


def fit_with_shared_passes(
    solvers: Sequence[Generator[Question, Answer, Fitted]],
    run_pass: Callable[[dict[int, Question]], Iterable[Answer]],
) -> list[Fitted]:
    """Run all `solvers` to completion and return their results.

    On each iteration, every unfinished solver yields a request and `run_pass` returns the responses in order.
    """
    results = [None] * len(solvers)
    responses = dict.fromkeys(range(len(solvers)))
    while True:
        requests = {}
        for solver_id, response in responses.items():
            try:
                requests[solver_id] = solvers[solver_id].send(response)
            except StopIteration as stop:
                results[solver_id] = stop.value
        if not requests:
            return results
        responses = dict(zip(requests, run_pass(requests), strict=True))
