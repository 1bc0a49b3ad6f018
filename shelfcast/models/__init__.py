"""Models trained across all store-SKU pairs. Training is distributed; only coefficients are collected to the driver."""
