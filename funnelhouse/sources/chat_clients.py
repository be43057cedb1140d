"""Chat clients that run on executors.

A client is called as ``client(model, system, prompt, temperature)`` and returns the response text.
"""

import json
import os
import re
import threading
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

API_KEY_ENV_VAR = "FUNNELHOUSE_MODEL_KEY"

ChatClient = Callable[[str, str, str, float], str | None]


class RateLimiter:
    """Thread-safe rate limiter that spaces calls at least ``interval`` seconds apart."""

    def __init__(self, interval: float, first_delay: float = 0.0):
        self._interval = interval
        self._next_turn = time.monotonic() + first_delay
        self._lock = threading.Lock()

    def wait(self) -> None:
        with self._lock:
            time.sleep(max(self._next_turn - time.monotonic(), 0))
            self._next_turn = time.monotonic() + self._interval


@dataclass(frozen=True)
class HostedChatClient:
    """Client for a chat-completions endpoint.

    The API key is read from the executor's environment so it never appears in a query plan or log.
    """

    url: str
    timeout_seconds: float = 120.0

    def __call__(
        self, model: str, system: str, prompt: str, temperature: float
    ) -> str | None:
        messages = [
            {"role": "system", "content": system},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps(
            {"model": model, "temperature": temperature, "messages": messages}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


class TemplateChatClient:
    """Stub client for offline runs that fills a fixed template with the prompt's metrics."""

    NAME = "offline-template"

    _FIGURE = re.compile(r"^(\w+): (\S+)$", re.MULTILINE)
    _TEXT = """\
# {event_date} 지표 메모 (서식으로 자동 작성)

## 1) 오늘 요약
- 광고 매출은 {ad_revenue}, 전일 대비 {revenue_vs_prev}입니다.
- 광고비는 {ad_cost}, 전일 대비 {cost_vs_prev}입니다.
- 결제 {payments_total}건 가운데 {payments_success}건이 승인되었습니다.

## 2) 살펴볼 신호
1. 매출이 주간 평균 대비 {revenue_vs_week}입니다. 가설: 캠페인 구성이 바뀌었습니다.
2. 결제 실패가 주간 평균 대비 {failed_vs_week}입니다. 가설: 특정 사유에 몰렸습니다.
3. 결제 성공률이 전일 대비 {success_rate_vs_prev}입니다. 가설: 소규모 캠페인의 영향입니다.

## 3) 할 일
- [Owner: 광고 운영 | DUE: {due}] 매출 변동이 가장 큰 캠페인 3개 점검
- [Owner: 결제 운영 | DUE: {due}] 실패한 결제 {payments_failed}건을 사유별로 분류
- [Owner: 데이터 | DUE: {due}] 품질 점수가 100점인지 확인

## 4) 부족한 자료
- 캠페인별 예산과 집행 일정
"""

    def __call__(self, model: str, system: str, prompt: str, temperature: float) -> str:
        metrics = dict(self._FIGURE.findall(prompt))
        due_date = date.fromisoformat(metrics["event_date"]) + timedelta(days=2)
        return self._TEXT.format(**metrics, due=due_date)
