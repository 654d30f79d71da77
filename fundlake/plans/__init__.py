"""Domain plans: report lines to bronze, registry, series, macro and fund
models, dashboards and audits. Each function builds one lazy DataFrame."""
