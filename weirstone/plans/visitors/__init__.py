"""E-commerce visitor analytics: return-purchase prediction and checkout funnels."""
