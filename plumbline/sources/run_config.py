"""JSON configuration for a validation run, and the paths derived from it."""

import json
from dataclasses import dataclass

from plumbline.functions.text import fold_name

RUN_MODES = ("local", "cluster")

# Root path of the delivered files in an Azure Data Lake Storage container.
CLUSTER_ROOT = "abfss://{container}@{account}.dfs.core.windows.net/datafiles"


class ConfigError(ValueError):
    """Raised when a run configuration is invalid."""


@dataclass(frozen=True)
class RunPaths:
    """The input, report and summary paths of a run."""

    input: str
    report: str
    summary: str


@dataclass(frozen=True)
class RunConfig:
    """The file to validate and its storage location."""

    file_name: str
    run_mode: str
    storage_account: str | None = None
    storage_container: str | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.file_name, str):
            raise ConfigError("The run configuration needs a fileName")
        if (
            not isinstance(self.run_mode, str)
            or fold_name(self.run_mode) not in RUN_MODES
        ):
            raise ConfigError(
                f"Unknown runMode {self.run_mode!r}; expected {' or '.join(RUN_MODES)}"
            )

    @classmethod
    def from_json(cls, text: str) -> "RunConfig":
        """Parse a JSON object with the keys storageAccount, storageAccountContainer, fileName and runMode."""
        try:
            settings = json.loads(text)
        except (TypeError, json.JSONDecodeError) as error:
            raise ConfigError(
                f"The run configuration is not valid JSON: {error}"
            ) from error
        if not isinstance(settings, dict):
            raise ConfigError("The run configuration must be a JSON object")
        return cls(
            file_name=settings.get("fileName"),
            run_mode=settings.get("runMode"),
            storage_account=settings.get("storageAccount"),
            storage_container=settings.get("storageAccountContainer"),
        )

    def paths(
        self, local_root: str | None = None, cluster_root: str = CLUSTER_ROOT
    ) -> RunPaths:
        """Resolve the run's paths under the local or cluster root, depending on the run mode."""
        if fold_name(self.run_mode) == "local":
            if not local_root:
                raise ConfigError("A local run needs a root folder")
            root = local_root
        else:
            if not (self.storage_account and self.storage_container):
                raise ConfigError(
                    "A cluster run needs a storageAccount and a storageAccountContainer"
                )
            root = cluster_root.format(
                account=self.storage_account, container=self.storage_container
            )
        name = self.file_name.upper()
        input_path = f"{root.rstrip('/')}/{name}_FILES/{name}"
        return RunPaths(
            input=input_path,
            report=f"{input_path}_VALIDATION",
            summary=f"{input_path}_SUMMARY",
        )
