"""Models for attendance forecasting, host loss risk, recommendations and customer segmentation."""
