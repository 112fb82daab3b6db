"""Production model monitoring: feature and score drift, performance once labels are available, and alerts."""
