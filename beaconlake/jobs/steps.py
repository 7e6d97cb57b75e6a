"""Resumable execution of a batch's steps in dependency order."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from beaconlake.folders import Folder
from beaconlake.session import run_concurrently

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """An idempotent action and the names of the upstream steps it depends on."""

    name: str
    action: Callable[[], None]
    needs: tuple[str, ...] = ()


class StepsFailedError(RuntimeError):
    """Some steps exhausted their retries. All steps that don't depend on them have finished."""

    def __init__(self, failed: Sequence[str], skipped: Sequence[str]):
        self.failed = sorted(failed)
        self.skipped = sorted(skipped)
        super().__init__(
            f"failed steps: {self.failed}; skipped because of them: {self.skipped}"
        )


def run_steps(
    steps: Sequence[Step], checkpoint_folder: Folder, max_attempts: int = 2
) -> None:
    """Run each step once its dependencies succeed, unless ``checkpoint_folder`` marks it done."""
    futures: dict[str, Future] = {}
    for step in steps:
        if missing_deps := set(step.needs) - set(futures):
            raise ValueError(
                f"{step.name} needs {sorted(missing_deps)}, which don't come before it"
            )
        futures[step.name] = Future()
    errors: dict[str, Exception] = {}

    def run_with_retries(step: Step) -> bool:
        for attempt in range(1, max_attempts + 1):
            try:
                step.action()
            except Exception as error:
                _LOG.warning(
                    "attempt %d at step %s failed: %s", attempt, step.name, error
                )
                errors[step.name] = error
            else:
                (checkpoint_folder / step.name).create()
                errors.pop(step.name, None)
                return True
        return False

    def run_step(step: Step) -> bool:
        done = False
        try:
            ready = all(futures[name].result() for name in step.needs)
            done = ready and (
                (checkpoint_folder / step.name).exists() or run_with_retries(step)
            )
        finally:
            futures[step.name].set_result(done)
        return done

    results = run_concurrently(
        checkpoint_folder.spark, *(partial(run_step, step) for step in steps)
    )
    if errors:
        unfinished = {step.name for step, done in zip(steps, results) if not done}
        cause = next(iter(errors.values()))
        raise StepsFailedError(list(errors), list(unfinished - set(errors))) from cause
