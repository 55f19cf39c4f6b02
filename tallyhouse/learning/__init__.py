"""Models trained on sales and stock history: demand forecasting, stockout risk and anomaly detection."""
