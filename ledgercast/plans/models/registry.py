"""The model registry: numbered versions of stored models, and the aliases that point at them."""

import uuid

from ledgercast.errors import RegistryError
from ledgercast.plans.models.model import Model
from ledgercast.sources.warehouse import Warehouse

CHAMPION, CHALLENGER = "champion", "challenger"


class ModelRegistry:
    """Tracks model versions and aliases. Each change is one atomic write, immediately visible to other processes."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._document = warehouse.document("models", "registry")

    def _snapshot(self) -> tuple[int, dict]:
        revision, state = self._document.snapshot()
        return revision, state or {"versions": [], "aliases": {}}

    @staticmethod
    def _entry(state: dict, version: int) -> dict:
        if not 1 <= version <= len(state["versions"]):
            raise RegistryError(f"model version {version} is not registered")
        return state["versions"][version - 1]

    def store(self, model: Model) -> str:
        """Save a model without registering it, and return its path."""
        path = self.warehouse.path("models", f"artifacts/{uuid.uuid4().hex}")
        model.save(self.warehouse.spark, path)
        return path

    def register(self, path: str, **metadata: object) -> int:
        """Register a saved model as the next version and assign it the challenger alias."""
        revision, state = self._snapshot()
        state["versions"].append({"path": path, **metadata})
        version = state["aliases"][CHALLENGER] = len(state["versions"])
        self._document.write(state, based_on=revision)
        return version

    def update(
        self, version: int, alias: str | None = None, **metadata: object
    ) -> None:
        """Update a version's metadata and optionally assign it an alias in the same write."""
        revision, state = self._snapshot()
        self._entry(state, version).update(metadata)
        if alias:
            state["aliases"][alias] = version
        self._document.write(state, based_on=revision)

    def versions(self) -> dict[int, dict]:
        """Return each version's metadata, keyed by version number."""
        return dict(enumerate(self._snapshot()[1]["versions"], 1))

    def find(self, alias: str) -> int | None:
        return self._snapshot()[1]["aliases"].get(alias)

    def resolve(self, alias: str) -> int:
        """Return the version an alias points to. Raise ``RegistryError`` if the alias doesn't exist."""
        version = self.find(alias)
        if version is None:
            raise RegistryError(f"no model has the alias {alias}")
        return version

    def load(self, version: int) -> Model:
        return Model.load(
            self.warehouse.spark, self._entry(self._snapshot()[1], version)["path"]
        )
