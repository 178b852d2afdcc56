"""The layered jobs, the persisted stage runner and the named job catalogue."""
