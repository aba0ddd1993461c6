"""Taxi pickup analytics on Spark: pickup zones, demand by zone, and surcharge prediction."""

from kerbside.errors import InputError, ModelError
from kerbside.operators.demand_model import DemandModel
from kerbside.operators.surcharge_model import SurchargeModel
from kerbside.operators.zone_map import ZoneMap
from kerbside.session import build_session

__all__ = [
    "DemandModel",
    "InputError",
    "ModelError",
    "SurchargeModel",
    "ZoneMap",
    "build_session",
]
