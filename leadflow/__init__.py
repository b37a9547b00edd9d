"""Sales-funnel analytics on Spark: weekly funnel report, lead history and log quality."""

from .config import FunnelParams, report_week
from .sources.tables import CrmTables

__all__ = ["CrmTables", "FunnelParams", "report_week"]
