"""Model client for servers that implement the chat completions API."""

import base64
import json
import urllib.request
from dataclasses import dataclass, field

from proofmill.operators.inference.services import CallSettings


@dataclass(frozen=True)
class ChatClient:
    """Client that posts a prompt and an inline image to `base_url`/chat/completions and returns the response text."""

    base_url: str
    api_key: str = field(default="", repr=False)

    def __call__(self, prompt: str, image: bytes, settings: CallSettings) -> str:
        media_type = "image/png" if image.startswith(b"\x89PNG") else "image/jpeg"
        image_url = {
            "url": f"data:{media_type};base64,{base64.b64encode(image).decode()}"
        }
        content = [
            {"type": "text", "text": prompt},
            {"type": "image_url", "image_url": image_url},
        ]
        schema = {"name": "reply", "schema": settings.reply_schema}
        body = {
            "model": settings.model,
            "temperature": settings.temperature,
            "max_tokens": settings.max_tokens,
            "messages": [
                {"role": "system", "content": settings.system_message},
                {"role": "user", "content": content},
            ],
            "response_format": {"type": "json_schema", "json_schema": schema},
        }
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/chat/completions", json.dumps(body).encode()
        )
        request.add_header("Content-Type", "application/json")
        if self.api_key:
            request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        with urllib.request.urlopen(
            request, timeout=settings.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]
