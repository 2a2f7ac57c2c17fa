"""Campaign, voucher and discount analytics: active periods, performance and cost."""
