"""Jobs that detect approaches and landings in airport radar data and enrich them with wind readings."""
