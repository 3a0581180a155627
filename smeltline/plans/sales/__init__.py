"""Sales analytics: priced fact tables, revenue, market basket analysis and forecasts."""
