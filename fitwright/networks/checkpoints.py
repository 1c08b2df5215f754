"""Training checkpoints on shared storage, keyed by run name and epoch."""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np

from fitwright.networks.base import Weights
from fitwright.networks.replica import unflatten
from fitwright.networks.training import Measure, Progress, Schedule, Trainer
from fitwright.sources.files import find_paths
from fitwright.sources.small_tables import create_local_df
from fitwright.sources.weights import load_weights, build_weights_table
from fitwright.sources.workspace import ResultFolder

# Tensor name prefixes for the three rows of the training state: weights and optimizer moments.
_STATE_PREFIXES = ("", "first_moment.", "second_moment.")
_TABLES = ("weights", "run", "history")
_RUN_SCHEMA = "schedule string, data_digest bigint"


@dataclass(frozen=True)
class Checkpoints:
    """Manages `<run name>/epoch-<number>` folders, each with the full state needed to resume.

    `weights` holds the network weights, optimizer moments and constants such as scaling parameters.
    `run` holds the schedule, including the replica count, and a checksum of the training data.
    `history` holds the losses recorded so far.
    """

    folder: ResultFolder
    run_name: str

    def of_epoch(self, epoch_no: int) -> ResultFolder:
        """Return the checkpoint folder for an epoch."""
        return self.folder.subfolder(f"{self.run_name}/epoch-{epoch_no:06d}")

    def save(
        self, trainer: Trainer, progress: Progress, constants: Weights
    ) -> ResultFolder:
        """Write a checkpoint and return its folder."""
        tensors = {
            prefix + name: tensor
            for prefix, flat_state in zip(_STATE_PREFIXES, progress.state)
            for name, tensor in unflatten(flat_state, progress.shapes).items()
        }
        target = self.of_epoch(progress.epoch_no)
        target.write(
            "weights",
            build_weights_table(target.spark, self.run_name, tensors | constants),
        )
        run_metadata = (
            json.dumps(asdict(_full_schedule(trainer))),
            trainer.data_digest,
        )
        target.write("run", create_local_df(target.spark, [run_metadata], _RUN_SCHEMA))
        target.write("history", progress.history_table(target.spark))
        return target

    def complete_epochs(self) -> list[int]:
        """Return the epochs where every table has a `_SUCCESS` marker, in ascending order."""

        def find_committed_epochs(table: str) -> set[int]:
            pattern = self.folder.path(f"{self.run_name}/epoch-*/{table}/_SUCCESS")
            markers = find_paths(self.folder.spark, pattern)
            return {
                int(marker.split("/")[-3].removeprefix("epoch-")) for marker in markers
            }

        return sorted(set.intersection(*map(find_committed_epochs, _TABLES)))

    def newest(self) -> tuple[Schedule, Weights]:
        """Load the latest complete checkpoint's schedule and tensors to set up a new trainer."""
        if not (epochs := self.complete_epochs()):
            raise FileNotFoundError(
                f"the run {self.run_name} has no complete checkpoint"
            )
        source = self.of_epoch(epochs[-1])
        schedule = Schedule(**json.loads(source.read("run").first().schedule))
        return schedule, load_weights(source.read("weights"), self.run_name)

    def restore(self, trainer: Trainer) -> Progress:
        """Restore the latest complete checkpoint, or return the initial state if there is none.

        The trainer may differ from the one that saved the checkpoint only in its stopping criteria.
        """
        initial = trainer.start()
        epochs = self.complete_epochs()
        if not epochs:
            return initial
        source = self.of_epoch(epochs[-1])
        saved_schedule, tensors = self.newest()
        if any(
            np.shape(tensors.get(name)) != shape
            for name, shape in initial.shapes.items()
        ):
            raise ValueError(
                f"the checkpoint in {source.root} belongs to another network"
            )
        stopping_criteria = {
            name: getattr(saved_schedule, name)
            for name in ("epochs", "max_steps", "patience")
        }
        if replace(_full_schedule(trainer), **stopping_criteria) != saved_schedule:
            raise ValueError(
                f"the checkpoint in {source.root} has another schedule: {saved_schedule}"
            )
        if source.read("run").first().data_digest != trainer.data_digest:
            raise ValueError(
                f"the checkpoint in {source.root} was learned from other examples"
            )
        state = [
            np.concatenate([tensors[prefix + name].ravel() for name in initial.shapes])
            for prefix in _STATE_PREFIXES
        ]
        history_df = source.read("history").orderBy(
            ["epoch_no", "stage"], ascending=[True, False]
        )
        history = tuple(Measure(*row) for row in history_df.collect())
        return Progress(
            epochs[-1], history[-1].n_steps, initial.shapes, np.stack(state), history
        )

    def resume(
        self, trainer: Trainer, constants: Weights | None = None
    ) -> Iterator[Progress]:
        """Resume from the latest complete checkpoint, saving then yielding progress each epoch."""
        for progress in trainer.epochs(self.restore(trainer)):
            self.save(trainer, progress, constants or {})
            yield progress


def _full_schedule(trainer: Trainer) -> Schedule:
    return replace(trainer.schedule, n_replicas=trainer.n_replicas)
