"""Select which ad bidders to call for each traffic segment and backtest the selection with Spark."""

from bidslate.session import build_session
from bidslate.settings import Run, RunWindow, Scoring, Strategy, Thresholds

__all__ = ["Run", "RunWindow", "Scoring", "Strategy", "Thresholds", "build_session"]
