"""Daily price jobs: chain metrics fused with daily BTC prices, the dashboard
series, the naive and forest price predictors, and the whole daily job."""
