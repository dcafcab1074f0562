"""End-to-end jobs that set up the warehouse layers and load feeds or files into the data mart."""

from starload.plans.warehouse.backlog import customer_files_to_dimension, warehouse_load
from starload.plans.warehouse.incremental import warehouse_load_restart
from starload.plans.warehouse.layers import create_warehouse_layers
from starload.plans.warehouse.validation import loaded_mart_validation

__all__ = [
    "create_warehouse_layers",
    "customer_files_to_dimension",
    "loaded_mart_validation",
    "warehouse_load",
    "warehouse_load_restart",
]
