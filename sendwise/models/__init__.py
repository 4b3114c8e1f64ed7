"""Send-time models: the fast-responder model, baselines, forests, asymmetric boosting."""
